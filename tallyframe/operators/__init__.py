"""Analytics over typed score and observation tables.

Each operator is a ``DataFrame -> DataFrame`` function that composes with
``DataFrame.transform``; none collects rows to the driver.
"""
