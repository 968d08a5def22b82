"""Entry point: run ``python -m cohortml --help``, or pass this file to ``spark-submit``."""

from cohortml.cli import main

if __name__ == "__main__":
    main()
