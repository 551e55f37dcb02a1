"""CLI entry point for the corpus jobs: ``python -m thumbcast.llm <job> --inputs FOLDER --output FOLDER``."""

from thumbcast.cli import main
from thumbcast.llm import queries
from thumbcast.llm.tables import CORPUS_TABLES

if __name__ == "__main__":
    main(modules=[queries], known=CORPUS_TABLES)
