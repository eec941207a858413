"""Run a job from the command line: ``python -m strainlens --help``."""

from strainlens.cli import main

main()
