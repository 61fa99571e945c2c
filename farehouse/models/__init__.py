"""Models fitted to trip data: tariffs, trip durations, demand and the zone network.

Every model is fitted from grouped aggregates over all rows, without sampling.
"""
