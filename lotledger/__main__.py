from lotledger.cli import main

main()
