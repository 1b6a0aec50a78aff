"""Launcher for spark-submit: ``spark-submit --py-files geoweft.zip run_job.py refresh|clean ...``."""

import sys

from geoweft.plans.ingest import main

if __name__ == "__main__":
    sys.exit(main())
