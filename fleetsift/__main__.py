"""Entry point for `python -m fleetsift` and `spark-submit fleetsift/__main__.py`."""

from fleetsift.cli import main

if __name__ == "__main__":
    main()
