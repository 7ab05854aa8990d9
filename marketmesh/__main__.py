"""Entry point for ``python -m marketmesh`` and ``spark-submit``."""

from marketmesh.cli import main

if __name__ == "__main__":
    main()
