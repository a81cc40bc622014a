"""Readers and writers: labelled history, topic records, the scored store and exports."""
