"""Run a job from the command line; ``python -m ebbline --help`` lists the available jobs."""

from ebbline.cli import main

main()
