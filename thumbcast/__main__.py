"""Entry point for ``python -m thumbcast`` and ``spark-submit``."""

from thumbcast.cli import main

if __name__ == "__main__":
    main()
