"""Landing file names: which files are data files and which date they carry."""

from pyspark.sql import Column
from pyspark.sql import functions as F

FILE_PREFIX = "paysim_transactions_"
# A loadable name is the prefix, eight digits YYYYMMDD and '.csv', nothing else.
FILE_NAME_PATTERN = r"^paysim_transactions_([0-9]{8})\.csv$"


def is_listed_data_file(path: Column | str = "file_path") -> Column:
    """True for paths a loader considers: containing 'paysim', ending '.csv'.

    Both tests are case-sensitive, so '.CSV' and '.csv.tmp' are not listed.
    """
    path = F.col(path) if isinstance(path, str) else path
    return path.contains("paysim") & path.endswith(".csv")


def file_date(name: Column | str = "file_name") -> Column:
    """Business date of a landing file from its name, NULL if badly named.

    Seven digits, extra text or an impossible date such as 20240230 give NULL.
    """
    name = F.col(name) if isinstance(name, str) else name
    digits = F.regexp_extract(name, FILE_NAME_PATTERN, 1)
    return F.when(digits != "", F.try_to_date(digits, "yyyyMMdd"))
