"""Entry point for running jobs with `python -m rollbook` or by passing this file to `spark-submit`."""

from rollbook.cli import main

if __name__ == "__main__":
    main()
