"""Entry point for `python -m tallyspan` and for `spark-submit`."""

from tallyspan.cli import main

main()
