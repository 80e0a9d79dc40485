"""SQL expression builders and column naming rules.

The builders take and return Spark SQL strings for use in ``selectExpr`` or ``F.expr``. Feature tables have hundreds
of columns, and parsing an expression is ten times faster than building it from chained ``Column`` calls.
"""
