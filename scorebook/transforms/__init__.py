"""Transformations from feeds to dimension, log and fact rows. This package does not write to tables."""
