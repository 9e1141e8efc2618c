"""Reports for tuning the detector and investigating flagged traffic.

Unless stated otherwise, reports expect complete events and do not write any output.
"""
