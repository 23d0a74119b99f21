"""Entry point for ``python -m fillrate`` and for ``spark-submit``."""

from fillrate.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
