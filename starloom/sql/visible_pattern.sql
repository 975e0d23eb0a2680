-- Any character that is not Unicode white space.
'[^\t-\r\x{85}\p{Z}]'
