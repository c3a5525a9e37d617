"""Entry point for the corpus preparation CLI."""

from wavelift.llm.cli import main

if __name__ == "__main__":
    main()
