"""Schemas of the stored outputs."""

from pyspark.sql import types as T

_L, _D, _F, _I = T.LongType(), T.DateType(), T.DoubleType(), T.IntegerType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t) for n, t in fields])


SECURITY_QUARTERS = _schema(("permno", _L), ("qdate", _D), ("cfacshr", _F), ("p", _F), ("tso", _F), ("me", _F))

HOLDINGS = _schema(("rdate", _D), ("fdate", _D), ("first_report", _I), ("last_report", _I), ("mgrno", _L),
                   ("permno", _L), ("num_inst", _L), ("shares", _F), ("cfacshr", _F), ("p", _F), ("tso", _F),
                   ("me", _F), ("shares_adj", _F))

PANEL = _schema(("permno", _L), ("rdate", _D), ("numowners", _L), ("io_total", _F), ("ioc_hhi", _F),
                ("dbreadth", _F), ("cfacshr", _F), ("p", _F), ("tso", _F), ("me", _F), ("io_missing", _I),
                ("ior", _F), ("io_g1", _I), ("io_ded", _F), ("io_qix", _F), ("io_tra", _F))

REJECTED_LINES = _schema(("line", T.StringType()), ("reason", T.StringType()))

COMPONENTS = _schema(("permno", _L), ("rdate", _D), ("numowners", _L), ("newinst", _L), ("oldinst", _L),
                     ("numinst", _L), ("io_total", _F), ("io_ss", _F), ("s_ded", _F), ("s_qix", _F), ("s_tra", _F))

STATE = _schema(("rdate", _D), ("digest", T.DecimalType(38, 0)))

PROGRESS = _schema(("rdate", _D), ("n_rows", _L))
