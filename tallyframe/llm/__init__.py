"""Jobs that turn a corpus of documents into training data.

Language identification, duplicate detection, decontamination, mixing and
sharding, with scans for toxic text, licences and secrets, document
fingerprints and WARC archives. Every operator takes and returns DataFrames.
"""
