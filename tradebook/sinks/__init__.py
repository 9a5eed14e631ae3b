"""Writers: format-validated table export and date-stamped report publication."""
