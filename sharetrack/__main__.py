"""Entry point for `python -m sharetrack` and for spark-submit."""

from sharetrack.cli import main

if __name__ == "__main__":
    main()
