"""Synthetic CSV test files in various dialects, including deliberately malformed records."""

from cohortloom.sources.schemas import (
    CSV_ARCHIVE,
    CUSTOMERS,
    ORDERS,
    PAYMENTS,
    REVIEWS,
    SCHEMAS,
)
from tests import brute_force, shops

CSV_HEADERS = {name: ",".join(schema.names) for name, schema in SCHEMAS.items()}
LONG_TEXT = 'say ""hi"", \\ and\n\n' * 5000

FILES = {
    "a/orders.csv": (
        ORDERS,
        f"\N{BOM}{CSV_HEADERS[ORDERS]}\r\n\r\n"
        'o1,c1,delivered,2017-10-15 00:30:00,"",,,\r\n'
        'o1,c1,delivered,2017-10-15 00:30:00,"",,,\r\n'
        "o2,c2,delivered,2018-02-30 10:00:00,,,,\r\n"
        "o3,c3,delivered,2018-02-03 24:00:00,,,,\r\n"
        "o4,c4,delivered,2018-2-3 10:00:00,,,,\r\n"
        'o5,c5,delivered,"2018-02-03 10:00:00\n",,,,\r\n'
        "o6,c6,delivered,2018-02-03 10:00:00,2018-02-03 10:00:60,,,\r\n"
        '"",c7,delivered,2018-02-03 10:00:00,,,,\r\n'
        "o8,c8,delivered,2018-02-03 10:00:00,,,\r\n"
        "o9,c9,delivered,2018-02-03 10:00:00,,,,,\r\n"
        " o10 ,c10, ,2016-02-29 23:59:59,,,,",
    ),
    "a/customers.csv": (
        CUSTOMERS,
        '\N{BOM}"note, extra","customer_state","customer_city","customer_id","customer_unique_id",'
        '"customer_zip_code_prefix"\n"x","QB","são, joão","c1","p1","01037"\n\n""\n \n',
    ),
    "a/payments.csv": (
        PAYMENTS,
        f"\n{CSV_HEADERS[PAYMENTS]}\n"
        + "".join(
            f"o1,1,voucher,1,{v}\n"
            for v in ('"12,50"', "1.", ".5", "1.234", "1e3", " 1")
        )
        + "".join(
            f"o1,{v},voucher,,-0.5\n"
            for v in ("+1", "1.0", "1234567890", "٣", "-007", "")
        )
        + "o1,2,,1,9999999999999999.99\n",
    ),
    "a/reviews.csv": (
        REVIEWS,
        f"{CSV_HEADERS[REVIEWS]}\n"
        + 'r1,o1,9," \ttitle\\","two\r\nlines, ""quoted"" 😀",,\n' * 9
        + f'r2,o1,,"""","{LONG_TEXT}",2018-01-01 00:00:00,\n'
        + 'r3,o2,5,,"\n",,',
    ),
    "b/orders.csv": (ORDERS, CSV_HEADERS[ORDERS]),
    "b/payments.csv": (PAYMENTS, "order_id,payment_value\no1,1.00\n"),
    "b/reviews.csv": (REVIEWS, "\n\n"),
    "b/coupons.csv": ("unknown", "code\nWINTER\nSUMMER\n"),
}


def write_loose_files(folder, files=FILES):
    for name, (_, content) in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(content.encode())
    return str(folder)


def write_archive(folder):
    folder.mkdir()
    rows = [
        (file_id, name, *file) for file_id, (name, file) in enumerate(FILES.items())
    ]
    return shops.write_shop(folder, {CSV_ARCHIVE: rows})


def get_accepted_rows(files, table):
    return [
        row
        for file in files
        if file[0] == table
        for row in brute_force.read_csv(*file)[0]
    ]
