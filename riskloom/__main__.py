"""CLI entry point, also used as the ``spark-submit`` application file."""

from riskloom.cli import main

if __name__ == "__main__":
    main()
