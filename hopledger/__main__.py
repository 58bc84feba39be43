"""Command-line entry point."""

from hopledger.cli import main

if __name__ == "__main__":
    main()
