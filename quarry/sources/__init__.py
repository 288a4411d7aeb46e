"""Readers and writers: delimited, fixed-width, JSON, text, LIBSVM, Parquet,
Avro, binary messages, databases and document folders."""
