concat(digest[1:8], '-', digest[9:12], '-3', digest[14:16], '-8', digest[18:20], '-', digest[21:])
