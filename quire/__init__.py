"""quire: a PySpark text-indexing library.

Reads `[[Title]] body` document collections, cleans and tokenises them, drops
stop words, stems with Porter's algorithm, and builds document lengths, term
frequencies, term vectors, corpus statistics and a frequency-ordered inverted
index, as DataFrames, tables or sharded text files, in batch or streaming.
"""
