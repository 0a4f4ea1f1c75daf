"""DataFrame -> DataFrame operators over the store's tables.

Every operator takes DataFrames and parameters and returns a lazy DataFrame;
none reads the clock (``as_of`` is a parameter) or collects rows to the driver
unless its docstring says why.
"""
