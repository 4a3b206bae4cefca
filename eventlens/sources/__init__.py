"""Readers and writers: delivered tables, workbooks, bar files and result CSV folders."""
