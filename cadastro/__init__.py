"""Customer-profile building blocks on Spark.

Turns raw customer, contact-consent and address extracts into an
analysis-ready customer profile with native Spark DataFrame operations, plus
the audits that explain what the profile drops, repeats or codes as missing.
"""
