"""CLI entry point. Run ``python -m leadledger``, or pass this file to spark-submit."""

from leadledger.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
