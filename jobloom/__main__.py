"""Entry point for `python -m jobloom` and spark-submit."""

from jobloom.cli import main

if __name__ == "__main__":
    main()
