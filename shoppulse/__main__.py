"""Entry point for `python -m shoppulse` and for `spark-submit`."""

from shoppulse.cli import main

if __name__ == "__main__":
    main()
