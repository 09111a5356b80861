"""`python -m lineloom.llm JOB ...` runs one of the corpus jobs."""

from lineloom import cli
from lineloom.jobs import jobs_in
from lineloom.llm import queries

if __name__ == "__main__":
    cli.main(jobs=jobs_in(queries))
