"""Command-line entry point. See ``python -m tastemesh --help``."""

from tastemesh.cli import main

if __name__ == "__main__":
    main()
