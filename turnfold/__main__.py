"""Entry point for ``python -m turnfold`` and for ``spark-submit``."""

from turnfold.cli import main

main()
