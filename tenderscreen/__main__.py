"""Run a job: ``python -m tenderscreen JOB ...``, or pass this file to ``spark-submit``."""

from tenderscreen.cli import main

if __name__ == "__main__":
    main()
