"""CLI entry point: ``python -m tradebook <job> <data_dir> [options]``."""

from tradebook.command_line import main

if __name__ == "__main__":
    main()
