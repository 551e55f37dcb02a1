"""Tests for the command-line interface."""

import pytest

from thumbcast.cli import available_jobs, build_parser


def parse_cli_args(*arguments):
    return vars(build_parser().parse_args(arguments))


def test_every_job_has_help(capsys):
    parser = build_parser()
    for name in available_jobs():
        with pytest.raises(SystemExit):
            parser.parse_args([name, "--help"])
        assert "--inputs" in capsys.readouterr().out
    assert "build_engagement_table" in parser.format_help()
