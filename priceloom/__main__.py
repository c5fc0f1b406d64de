"""Entry point for running jobs with ``python -m priceloom`` or ``spark-submit``."""

from priceloom.cli import main

if __name__ == "__main__":
    main()
