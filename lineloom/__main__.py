"""Entry point for `python -m lineloom` and `spark-submit`."""

from lineloom.cli import main

if __name__ == "__main__":
    main()
