"""Entry point for `python -m airseries` and spark-submit."""

from airseries.cli import main

if __name__ == "__main__":
    main()
