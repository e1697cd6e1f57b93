from cohortlens.catalog import public_functions
from cohortlens.cli import main
from cohortlens.llm import queries
from cohortlens.llm.tables import TABLES

if __name__ == "__main__":
    main(known=public_functions(queries), tables=TABLES, program="cohortlens.llm")
