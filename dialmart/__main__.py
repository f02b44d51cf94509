"""CLI entry point. Run ``python -m dialmart --help`` or pass this file to spark-submit."""

from dialmart.cli import main

if __name__ == "__main__":
    main()
