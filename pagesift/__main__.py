"""Run the search job with ``python -m pagesift`` or ``spark-submit``."""

from pagesift.cli import main

if __name__ == "__main__":
    main()
