"""Entry point for ``python -m storylake`` and ``spark-submit``."""

from storylake.cli import main

if __name__ == "__main__":
    main()
