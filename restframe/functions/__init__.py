"""Column expressions shared by the operators. None of them require a shuffle or a Python UDF."""
