"""Entry point for ``python -m fevertrace`` and for spark-submit."""

from fevertrace.cli import main

if __name__ == "__main__":
    main()
