"""Run a corpus query from the command line: ``python -m priceloom.llm --help``."""

from priceloom.cli import main

if __name__ == "__main__":
    main(module_names=["llm.queries"])
