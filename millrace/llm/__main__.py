"""Entry point for the ``millrace`` CLI with the corpus jobs."""

from millrace.cli import main
from millrace.llm import jobs

main(packages=[jobs])
