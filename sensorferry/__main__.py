"""CLI entry point for ``python -m sensorferry`` and ``spark-submit``."""

from sensorferry.cli import main

raise SystemExit(main())
