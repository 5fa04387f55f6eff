"""Entry point for ``python -m portolan`` and ``spark-submit portolan/__main__.py``."""

from portolan.cli import main

if __name__ == "__main__":
    main()
