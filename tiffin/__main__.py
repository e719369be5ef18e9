"""Entry point for ``python -m tiffin`` and spark-submit."""

from tiffin.cli import main

if __name__ == "__main__":
    main()
