"""Run any job with ``python -m pagesift.plans`` or ``spark-submit``."""

from pagesift.plans.catalog import main

if __name__ == "__main__":
    main()
