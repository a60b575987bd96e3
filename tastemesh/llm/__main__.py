"""Run as ``python -m tastemesh.llm``."""

from tastemesh.llm.cli import main

if __name__ == "__main__":
    main()
