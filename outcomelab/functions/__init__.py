"""Column -> Column functions: recodes of coded fields and 0/1 indicator flags."""
