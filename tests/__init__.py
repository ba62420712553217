"""Tests of the library, run with TEST_DATA_DIR naming the folder of test tables."""
