from foldwise.cli import main
from foldwise.llm.jobs import JOBS

if __name__ == "__main__":
    main(jobs={job.__name__: job for job in JOBS})
