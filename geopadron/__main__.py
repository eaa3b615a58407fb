"""Entry point for ``python -m geopadron`` and ``spark-submit``."""

from geopadron.cli import main

if __name__ == "__main__":
    main()
