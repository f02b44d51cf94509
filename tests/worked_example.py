"""A synthetic 13-row CSV export whose expected results are calculated by hand in the tests.

The data verifies the order of the cleaning steps. The median signal strength is -80.5. It would
be -70.5 before the key filter or after deduplication, and -90 after the timestamp filter.
"""

from pathlib import Path

from tests.support import CSV_HEADER

LINES = """\
c01,CU000544,+2345501234567,TW1,voice,90,1.5,-120,2024-04-01 00:00:00,Yes,800,4g,n
c01,CU000544,+2345501234567,TW1,voice,90,1.5,-120,2024-04-01 00:00:00,Yes,800,4g,n
c02,CU000544,0550-123-4567,,SMS,,,-110,2024-04-30 00:00:00,0,800,3G,TRUE
c02,CU000544,0550-123-4567,UNKNOWN,SMS,0,0,-110,2024-04-30 00:00:00,0,800,3G,TRUE
c03,CU000544,2345501234567,INVALID_7,video-call,-30,2,-90,2024-04-30 12:00:00,t,800,5g,maybe
c04,CU000001,055012,TW2,DATA,7.5,3,,2024-04-07 06:00:00,Y,300,4G,No
c05,CU000002,05500000002,TW2,voice,61,0,-70,2024-02-29 22:00:00,false,900,2g,1
c05,CU000002,05500000002,TW2,VOICE,61,0,-70,2024-02-29 22:00:00,false,900,2g,1
c06,CU000003,none given,TW1,,10,0,-30,2024-04-15 18:00:00,,,,
c07,CU000004,05500000004,TW1,voice,10,0,-29,2025-01-01 08:00:00,yes,2000,4G,no
c08,CU000005,05500000005,TW1,voice,10,0,-71,not-a-date,yes,50,4G,no
c09,,05500000006,TW1,voice,10,0,-50,2024-04-02 09:00:00,yes,50,4G,no
c10,CU000007,N/A,TW1,voice,10,0,-50,2024-04-02 09:00:00,yes,50,4G,no
""".splitlines()


def write_export(export_dir: Path, lines: list[str] = LINES) -> str:
    """Write lines round-robin to two CSV files to exercise deduplication across files."""
    export_dir.mkdir(parents=True, exist_ok=True)
    for file_name, file_lines in (("a.csv", lines[::2]), ("b.csv", lines[1::2])):
        (export_dir / file_name).write_text("\n".join([CSV_HEADER, *file_lines, ""]))
    return str(export_dir)
