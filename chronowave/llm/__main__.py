"""Run the corpus commands as ``python -m chronowave.llm`` or through ``spark-submit``."""

from chronowave.llm.cli import main

if __name__ == "__main__":
    main()
