"""The jobs, by subject.

A job takes a session and the folder of the input tables; one that stores something also takes an
output folder. Its logic lies in functions from DataFrames to DataFrames in the same module.
"""
