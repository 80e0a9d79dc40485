"""Generate dirty copies of the input tables by injecting synthetic edge-case values."""

import math
import random

import pyarrow as pa
import pyarrow.parquet as pq

from riskloom.sources.schemas import SCHEMAS

UNIQUE_KEY_TABLES = (
    "application_train",
    "application_test",
    "bureau",
    "previous_application",
)
EDGE_CASE_FLOATS = (None, None, math.nan, math.inf, -math.inf, 0.0, -1.5, 365243.0)
EDGE_CASE_INTEGERS = (None, None, 0, -7, 365243)
EDGE_CASE_STRINGS = (
    None,
    None,
    "",
    " ",
    "nan",
    "NA",
    "open",
    "a`b.c",
    "it's",
    'say "x", y',
    "a\\b",
    "two\nlines",
    "${x}",
    "é",
)
EDGE_CASE_CSV_LINES = (
    "",
    " ",
    "7",
    ",,,",
    '"8","","NA"," N",".5","1.2e+05",5.,+3,-0,"#N/A N/A","say ""x"", y",',
    "9,F,N,Y,1,2,3,4,5,6,a,b,",
    '10,F"M',
    '11,"F"M',
    '12,"',
    '13,""""',
    "-14,F",
    "1234567890123456789,F",
    "15,F,N,Y, 1",
    "16,F,N,Y,inf",
    "17,F,N,Y,1e",
    "18,F,N,Y,1d",
    "19,F,N,Y,1\n",
    '20,F,N,Y,1,2,3,4,5,6,"' + 'x""' * 20_000 + '"',
)


def write_dirty_tables(source_folder, target_folder):
    """Copy the tables, corrupting 5% of cells, duplicating rows and skewing a third of the history to one applicant."""
    rng = random.Random(7)
    for name, schema in SCHEMAS.items():
        column_types = dict(field.split() for field in schema.split(","))
        table = pq.read_table(f"{source_folder}/{name}.parquet")
        rows = table.to_pylist()
        if name == "application_train":
            hot_key = rows[3]["sk_id_curr"]
        if name == "application_csv":
            rows += [
                {
                    "line_id": -n,
                    "file_name": f"odd_{n % 3}.csv",
                    "line_no": n,
                    "line_text": line,
                }
                for n, line in enumerate(EDGE_CASE_CSV_LINES, start=1)
            ]
        elif name != "credit_csv":
            protected_columns = {
                "target",
                "sk_id_prev",
                *list(column_types)[: name in UNIQUE_KEY_TABLES],
            }
            for row in rows:
                if (
                    "sk_id_curr" in column_types.keys() - protected_columns
                    and rng.random() < 1 / 3
                ):
                    row["sk_id_curr"] = hot_key
                for column, dtype in column_types.items():
                    if column not in protected_columns and rng.random() < 0.05:
                        row[column] = rng.choice(
                            {
                                "double": EDGE_CASE_FLOATS,
                                "string": EDGE_CASE_STRINGS,
                            }.get(dtype, EDGE_CASE_INTEGERS)
                        )
            if name not in UNIQUE_KEY_TABLES:
                rows += rng.sample(rows, len(rows) // 10)
        rng.shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, table.schema), f"{target_folder}/{name}.parquet"
        )
