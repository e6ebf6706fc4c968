"""Entry point for running the CLI with `python -m pressvault` or `spark-submit`."""

from pressvault.cli import main

if __name__ == "__main__":
    main()
