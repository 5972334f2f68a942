"""Readers and writers: text lines, delimited text output, binary file trees, SequenceFiles."""
