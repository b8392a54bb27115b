"""Entry point for ``python -m gradeloom`` and spark-submit."""

from gradeloom.cli import main

if __name__ == "__main__":
    main()
