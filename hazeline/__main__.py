"""Entry point for ``python -m hazeline``."""

from hazeline.cli import main

if __name__ == "__main__":
    main()
