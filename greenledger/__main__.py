"""Entry point for `python -m greenledger` and for `spark-submit`."""

from greenledger.cli import main

if __name__ == "__main__":
    main()
